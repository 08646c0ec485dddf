"""Entry point for `python -m stakefile` and spark-submit."""

import sys

from stakefile.cli import main

if __name__ == "__main__":
    sys.exit(main())
