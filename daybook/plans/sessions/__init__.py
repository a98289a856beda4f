"""Session and activity analytics built from the open/close event log ``(id, id_user, action, date_action)``."""
