"""Jobs that audit streams for data loss, reconcile their copies and report fleet-wide status."""
