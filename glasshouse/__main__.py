import sys

from glasshouse.cli import main

sys.exit(main())
