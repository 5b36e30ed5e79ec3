"""Entry point for `python -m procurelens` and `spark-submit`."""

import sys

from procurelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
