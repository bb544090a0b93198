"""Reading inputs with their declared schemas, conforming them, and the
physical layouts (yearly ranges, clustering) the migration writes."""
