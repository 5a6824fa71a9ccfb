"""CLI entry point: run ``python -m touchline --help``, or pass this file to ``spark-submit``."""

from touchline.cli import main

if __name__ == "__main__":
    main()
