"""The corpus queries on the command line: `python -m balancete.llm <query> --input DIR [--output DIR]`."""

import sys

from balancete.catalog import get_module_queries
from balancete.cli import main
from balancete.llm import queries

if __name__ == "__main__":
    sys.exit(main(queries=get_module_queries(queries)))
