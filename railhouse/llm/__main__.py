"""Entry point for ``python -m railhouse.llm`` and for ``spark-submit``."""

import sys

from railhouse.cli import build_parser, main
from railhouse.llm.cli import COMMANDS

if __name__ == "__main__":
    about = "Corpus preparation for language-model training on Apache Spark."
    sys.exit(main(parser=build_parser("railhouse.llm", about, COMMANDS)))
