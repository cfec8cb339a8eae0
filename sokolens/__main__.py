import sys

from sokolens.cli import main

if __name__ == "__main__":
    sys.exit(main())
