"""Writers: the stored production log (append, truncate), CSV export and report tables."""
