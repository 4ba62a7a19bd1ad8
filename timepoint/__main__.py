import sys

from timepoint.cli import main

sys.exit(main())
