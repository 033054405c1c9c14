"""Entry point for `python -m pointfold` and `spark-submit`."""

import sys

from pointfold.cli import main

if __name__ == "__main__":
    sys.exit(main())
