"""Models trained on the event log. Each has one job to train and save it and another for inference."""
