"""Entry point for `python -m spokehouse`, and the application file for `spark-submit`."""

import sys

from spokehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
