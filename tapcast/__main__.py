"""Entry point for `python -m tapcast` and for spark-submit."""

from tapcast.cli import main

if __name__ == "__main__":
    main()
