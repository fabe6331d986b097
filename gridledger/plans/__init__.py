"""Job orchestration: which tasks run on an environment, and in what order."""
