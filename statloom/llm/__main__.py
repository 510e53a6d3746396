"""Entry point for ``python -m statloom.llm`` and for spark-submit."""

from statloom.llm.cli import main

if __name__ == "__main__":
    main()
