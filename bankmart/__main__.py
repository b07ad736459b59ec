import sys

from bankmart.cli import main

sys.exit(main())
