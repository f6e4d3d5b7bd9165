"""Entry point for `python -m fluidledger` and `spark-submit`."""

import sys

from fluidledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
