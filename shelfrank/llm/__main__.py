"""Entry point for running the corpus jobs with ``python -m shelfrank.llm`` or ``spark-submit``."""

from shelfrank.llm.cli import main

if __name__ == "__main__":
    main()
