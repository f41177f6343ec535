"""Data quality reports and filters for rows dropped by the load and for faulty devices, plates, distances and ids."""
