"""``python -m custlens``: see :mod:`custlens.cli`."""

import sys

from custlens.cli import main

sys.exit(main())
