"""Readers for lab tables, logger files, digitised figures and manually maintained lists."""
