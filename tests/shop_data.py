"""Where the test tables live: the folder named by TEST_DATA_DIR."""

import os


def data_dir(sf: str) -> str:
    """Folder of one scale's tables (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)
