"""Where the tests find their input tables."""

import os


def data_dir() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 input folders (required setting)."""
    return os.environ["TEST_DATA_DIR"]
