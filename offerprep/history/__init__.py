"""Jobs that analyse historical market exports."""
