"""Jobs that keep the stored meter history, account master and report up to date."""
