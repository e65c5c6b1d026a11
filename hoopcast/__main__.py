"""Entry point for `python -m hoopcast` and `spark-submit`."""

from hoopcast.cli import main

if __name__ == "__main__":
    main()
