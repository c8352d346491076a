"""Reading and writing tables, streams, stored views and exports."""
