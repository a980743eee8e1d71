"""Ride-booking analytics on Spark: load, audit, clean, validate and report
on rides, ride statuses, customers, drivers and vehicles."""
