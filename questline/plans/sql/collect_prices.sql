SELECT * FROM snapshots
