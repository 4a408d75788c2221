"""Run ``python -m servicelens``; see :mod:`servicelens.cli`."""

import sys

from servicelens.cli import main

sys.exit(main())
