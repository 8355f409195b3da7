"""Run a job from the command line: python -m headcount JOB DATA_DIR [--output PATH]."""

import sys

from headcount.cli import main

sys.exit(main())
