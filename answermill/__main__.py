import sys

from answermill.cli import main

sys.exit(main())
