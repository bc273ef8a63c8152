"""Entry point for ``python -m skyweave`` and ``spark-submit``."""

from skyweave.cli import main

if __name__ == "__main__":
    main()
