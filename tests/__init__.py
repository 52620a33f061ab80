"""Tests of the library. They need TEST_DATA_DIR to name the folder that holds the sample tables."""
