"""Reading and writing warehouse tables and staged deliveries."""
