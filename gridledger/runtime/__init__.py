"""What every job needs from the application it runs in: a session, shared files, and room to run side by side."""
