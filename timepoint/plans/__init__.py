"""The nine published models, defined as lazy query plans over the archive, and the job that builds and tests them."""
