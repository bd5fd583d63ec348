"""Jobs that load the warehouse: staging, dimensions, calendar and facts."""
