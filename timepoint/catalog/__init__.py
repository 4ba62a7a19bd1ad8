"""Archive catalog: agency and feed listings, copy requests and inventory audits."""
