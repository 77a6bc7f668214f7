"""CLI entry point for `python -m hostsieve` and `spark-submit hostsieve/__main__.py`."""

import sys

from hostsieve.cli import main

sys.exit(main())
