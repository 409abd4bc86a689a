"""Entry point for ``python -m taktwerk``, also usable as a ``spark-submit`` script."""

import sys

from taktwerk.cli import main

sys.exit(main())
