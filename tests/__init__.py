"""Test suite for the library. Set TEST_DATA_DIR to the location of the sample exports."""
