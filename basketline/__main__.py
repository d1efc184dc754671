import sys

from basketline.cli import main

sys.exit(main())
