"""What jobs need from the cluster: a session, a file system and shared working space."""
