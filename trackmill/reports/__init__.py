"""Reports and checks over the warehouse tables, implemented as DataFrame transformations."""
