"""End-to-end jobs: the warehouse layout and one function per published query."""
