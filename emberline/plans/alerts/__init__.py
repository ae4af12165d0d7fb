"""Jobs that analyse recorded smoke alerts."""
