"""Entry point for ``python -m feedgate``; this file can also be passed to spark-submit."""

import sys

from feedgate.cli import main

sys.exit(main())
