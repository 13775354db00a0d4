"""Entry point for `python -m playtally.llm` and for spark-submit."""

from playtally.llm.cli import main

if __name__ == "__main__":
    main()
