"""Entry point for ``python -m foldcraft`` and ``spark-submit``."""

from foldcraft.cli import main

if __name__ == "__main__":
    main()
