import sys

from logtide.cli import main

sys.exit(main())
