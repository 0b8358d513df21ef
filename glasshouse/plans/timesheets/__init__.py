"""Hours, sick leave and status reports built from timesheets."""
