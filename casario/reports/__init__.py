"""Standard reports over landed files and the archive, and fast approximations of them."""
