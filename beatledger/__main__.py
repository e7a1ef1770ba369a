"""Entry point: run `python -m beatledger`, or pass this file to `spark-submit`."""

import sys

from beatledger.cli import main

sys.exit(main())
