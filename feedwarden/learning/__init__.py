"""Models trained on the drift log and the run history."""
