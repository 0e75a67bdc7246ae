"""Entry point for `python -m carebeacon` and spark-submit."""

import sys

from carebeacon.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
