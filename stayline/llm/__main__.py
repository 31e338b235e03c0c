"""CLI entry point for the corpus queries: `python -m stayline.llm COMMAND --data-dir DIR`."""

from stayline.cli import main, collect_public_functions
from stayline.llm import queries

if __name__ == "__main__":
    main(commands=collect_public_functions(queries))
