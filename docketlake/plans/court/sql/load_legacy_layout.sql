-- uses: csv_records, load_intake_files
SELECT * FROM load_intake_files
WHERE file_name IN (
    SELECT file_name FROM csv_records
    WHERE record_number = 0 AND fields = [
        'rowNum', 'id', 'caseNumber', 'caption', 'name', 'dob', 'partyType', 'court', 'courtId', 'caseType',
        'filingDate', 'status', 'courtSystem', 'checksum', 'misc', 'lastScrape', 'notFoundAt', 'createdAt',
        'updatedAt', 'trackingNumber', 'caseTypeCode', 'location', 'defendant', 'plaintiff', 'error',
        'versions', 'parser', 'cjis', 'sentenceLength'])
