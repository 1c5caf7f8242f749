"""Script for ``spark-submit``: runs one of the commands of ``chronodim.jobs``."""

from chronodim.jobs import main

if __name__ == "__main__":
    main()
