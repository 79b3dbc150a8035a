"""Run the CLI with ``python -m cardsift``, or pass this file to ``spark-submit``."""

from cardsift.cli import main

if __name__ == "__main__":
    main()
