import sys

from tallyback.cli import main

sys.exit(main())
