"""``python -m bazaarlens``: the command line of ``bazaarlens.cli``."""

import sys

from bazaarlens.cli import main

sys.exit(main())
