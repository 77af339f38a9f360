import sys

from imobi.cli import main

sys.exit(main())
