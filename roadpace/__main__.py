"""Entry point for `python -m roadpace` and `spark-submit`."""

from roadpace.cli import main

if __name__ == "__main__":
    main()
