"""Entry point for ``python -m instep`` and ``spark-submit``."""

import sys

from instep.cli import main

sys.exit(main())
